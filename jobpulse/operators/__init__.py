"""DataFrame transformations: cleansing, serving queries and reports."""
