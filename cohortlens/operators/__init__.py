"""DataFrame-to-DataFrame analyses of the school tables."""
