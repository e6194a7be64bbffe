"""CLI entry point. Run ``python -m assaynet``, or pass this file to ``spark-submit``."""

from assaynet.cli import main

if __name__ == "__main__":
    main()
