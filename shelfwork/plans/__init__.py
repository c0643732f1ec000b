"""DataFrame transformations for books and documents."""
