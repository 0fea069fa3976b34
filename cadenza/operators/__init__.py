"""DataFrame-in, DataFrame-out operators.

* ``playlists`` -- current versions, flattening, validation of the dump.
* ``sentiment`` -- title sentiment from a lexicon or a caller's analyser.
* ``audio``     -- quarantine, dedup, fitting and scaling of audio records.
* ``catalogue`` -- tracks, track features, vectors, song info, popularity.
* ``requests``  -- request decoding, rejects and seed cleaning.
* ``similarity``-- exact cosine top-k without a cross join.
* ``ann``       -- approximate neighbours through an inverted-list index.
* ``pruned``    -- exact top-k that leaves out lists of tracks which can't matter.
* ``songs``     -- tracks that are one song under several URIs.
* ``moods``     -- the catalogue sorted by how tracks sound.
* ``suggestions`` -- the closest name for searches that find nothing.
* ``components``-- groups of values that links join.
* ``search``    -- catalogue search by pattern or plain text.
* ``replies``   -- details, cover art and JSON reply envelopes.
* ``harvest``   -- audio-feature fetch planning, lookups and records.
* ``summary``   -- size reports and distinct-count estimates.
* ``joins``     -- size-checked broadcasts.
"""
