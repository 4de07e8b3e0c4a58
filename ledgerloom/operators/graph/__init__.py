"""Graph algorithms over an edge table with the string columns `src` and `dst`."""
