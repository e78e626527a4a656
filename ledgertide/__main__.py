from ledgertide.cli import main

main()
