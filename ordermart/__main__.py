"""CLI entry point. Run `python -m ordermart`, or pass this file to `spark-submit`."""

from ordermart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
