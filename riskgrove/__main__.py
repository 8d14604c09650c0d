from riskgrove.cli import main

main()
