from pairomics.cli import main

main()
