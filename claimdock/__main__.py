from claimdock.cli import main

main()
