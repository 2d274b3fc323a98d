"""Entry point for ``python -m curvewright`` and for spark-submit."""

from curvewright.cli import main

if __name__ == "__main__":
    main()
