from tagstream.cli import main

main()
