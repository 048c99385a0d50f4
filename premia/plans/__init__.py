"""Jobs: each builds one result table from the raw tables found under a data folder."""
