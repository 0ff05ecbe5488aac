from countinghouse.cli import main

main()
