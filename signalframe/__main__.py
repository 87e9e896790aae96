"""CLI entry point. Run `python -m signalframe`, or pass this file to spark-submit."""

from signalframe.cli import main

if __name__ == "__main__":
    main()
