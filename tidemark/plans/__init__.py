"""Named jobs over a folder of the flow's tables, each with its checking SQL where one exists."""
