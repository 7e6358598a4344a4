from fleetledger.llm.cli import main

main()
