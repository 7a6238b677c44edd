SELECT * FROM delivered_counts
