SELECT * EXCLUDE (written) REPLACE (written AS keywords) FROM entries
