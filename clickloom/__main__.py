from clickloom.cli import main

main()
