"""Jobs that read and write stored tables: extract, load, build and the weekly run that chains them."""
