"""Order and order item fact tables, and the business reports built on them."""
