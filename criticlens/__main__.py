"""Entry point for `python -m criticlens` and for spark-submit."""

from criticlens.cli import main

if __name__ == "__main__":
    main()
