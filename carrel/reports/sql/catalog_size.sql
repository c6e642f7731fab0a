SELECT count(*) AS catalog_size FROM books
