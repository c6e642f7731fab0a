SELECT count(*) AS members FROM members
