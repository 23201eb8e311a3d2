"""Rerunnable jobs that apply operators to stored tables, write the results and validate the output."""
