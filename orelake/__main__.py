from orelake.cli import main

main()
