SELECT * FROM $movements WHERE quantity >= 0
