from wordweir.cli import main

main()
