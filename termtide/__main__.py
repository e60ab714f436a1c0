from termtide.cli import main

main()
