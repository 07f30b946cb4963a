from fevercast.cli import main

main()
