from churnspan.cli import main

main()
