from mansard.cli import main

main()
