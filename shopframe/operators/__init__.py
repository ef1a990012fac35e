"""DataFrame-to-DataFrame operators of the shop's data work."""
