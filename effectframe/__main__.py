from effectframe.cli import main

main()
