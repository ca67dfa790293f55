"""DataFrame transformations: cleaning, reports, health outcomes,
provider responses and live messages."""
