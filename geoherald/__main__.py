from geoherald.cli import main

main()
