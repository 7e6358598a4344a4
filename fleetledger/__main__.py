from fleetledger.cli import main

main()
