"""Streaming jobs that process files as they arrive. Each can be stopped at any time and resumed from its checkpoint.

None of them sets a watermark, because a migration must not drop late-arriving rows.
"""
