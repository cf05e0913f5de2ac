"""Daily K84 statements: fixed-width files that provide the accounting date of each customs transaction."""
