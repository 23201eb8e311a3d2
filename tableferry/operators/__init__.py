"""DataFrame transformations on table rows. Plans are responsible for writing the results."""
