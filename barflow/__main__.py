from barflow.cli import main

main()
