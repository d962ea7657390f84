from ticketloom.cli import main

main()
