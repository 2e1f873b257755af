"""DataFrame-to-DataFrame transformations: the catalogue's operators.

``reports``     released-film reports (one group-by each);
``statistics``  every report's groups from one scan and one shuffle;
``charts``      the nine bar charts as one long table;
``listing``     listing crawls flattened and joined to documents;
``messages``    JSON encoding/decoding of film messages, routing, document ids;
``collection``  upserts by id, change feeds and events, duplicate accounting.
"""
