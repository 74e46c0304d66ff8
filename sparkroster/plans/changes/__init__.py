"""Change data capture (CDC): merging the feed into the employee table and deriving datasets."""
