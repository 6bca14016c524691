from ledgerpulse.cli import main

main()
