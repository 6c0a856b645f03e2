from basketloom.llm.cli import main

main()
