-- Conforming drifted landings back to the plays schema gives back the plays table.
SELECT * FROM listens
