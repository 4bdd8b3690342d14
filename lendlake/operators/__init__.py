"""DataFrame transformations: loan business rules and the general-purpose operators they use."""
