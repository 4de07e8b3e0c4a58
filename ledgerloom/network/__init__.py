"""Graph analytics jobs over the network of transfers between accounts."""
