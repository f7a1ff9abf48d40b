from cardsieve.cli import main

main()
