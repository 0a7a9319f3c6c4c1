"""Registry of streaming jobs, keyed by name."""

from doortally.streaming.base import Stream
from doortally.streaming.crossings import (
    EntrySightings,
    PairFifo,
    SlidingFootfall,
    ZoneOccupancy,
)
from doortally.streaming.detections import (
    DemographicTracks,
    VisitsInsertNew,
    VisitsUpsert,
)
from doortally.streaming.final_peaks import FinalPeaks
from doortally.streaming.readings import (
    CameraSilence,
    IngestLineCounts,
    MonitorPeak,
    MonitorState,
)

STREAMS: dict[str, type[Stream]] = {
    stream.name: stream
    for stream in (
        IngestLineCounts,
        MonitorState,
        MonitorPeak,
        FinalPeaks,
        CameraSilence,
        PairFifo,
        ZoneOccupancy,
        SlidingFootfall,
        EntrySightings,
        VisitsUpsert,
        VisitsInsertNew,
        DemographicTracks,
    )
}
