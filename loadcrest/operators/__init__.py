"""DataFrame-to-DataFrame transformations. They perform no I/O outside the shared working directory."""
