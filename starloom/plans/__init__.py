"""The jobs of each mart: sales warehouse, charter star, book, lab and truck
marts, validation, incremental maintenance and management chains."""
