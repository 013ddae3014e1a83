"""Entry point for ``python -m tidelog`` and spark-submit."""

from tidelog.cli import main

if __name__ == "__main__":
    main()
