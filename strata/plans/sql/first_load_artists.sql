-- A first load with no stored cursor lands every row, NULL cursor values included.
SELECT * FROM artist_changes
