from dialgraph.cli import main

main()
