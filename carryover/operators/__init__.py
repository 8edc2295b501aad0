"""DataFrame-to-DataFrame operators of a migration."""
