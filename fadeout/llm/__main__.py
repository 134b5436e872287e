from fadeout.llm.cli import main

main()
