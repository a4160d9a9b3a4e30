"""Entry point for ``python -m shopvoice`` and ``spark-submit``."""

from shopvoice.command_line import main

if __name__ == "__main__":
    main()
