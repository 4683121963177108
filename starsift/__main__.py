"""CLI entry point. Run ``python -m starsift --help`` to list the available jobs."""

from starsift.cli import main

main()
