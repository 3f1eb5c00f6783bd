from meterledger.cli import main

main()
