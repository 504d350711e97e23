"""Entry point for ``python -m tidemark.llm``."""

from tidemark.llm.cli import main

main()
