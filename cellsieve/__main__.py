"""CLI entry point for ``python -m cellsieve`` and ``spark-submit``."""

from cellsieve.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
