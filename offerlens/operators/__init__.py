"""DataFrame -> DataFrame operators over pages, offers and the offer feed."""
