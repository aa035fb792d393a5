from feedlens.cli import main

main()
