"""DataFrame operators: feed classification, metrics, joins, rankings, graphs."""
