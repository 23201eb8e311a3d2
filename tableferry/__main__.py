"""Entry point for ``python -m tableferry`` and for spark-submit."""

from tableferry.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
