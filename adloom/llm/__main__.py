from adloom.llm.cli import main

main()
