"""Writers: delimited text and JSON folders, batch-keyed stores and search-index delivery."""
