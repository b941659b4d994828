"""Query plans for storing photos, joining them to messages and auditing them."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.photos import size_and_md5
from fleetlens.operators import photos
from fleetlens.operators.decoding import decode_messages_with_field
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.streaming.flows import PhotosToStore
from fleetlens.streaming.photos import ImageStore, PhotoMatch


def image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the image topic into a new store and return each object's name, size and MD5."""
    topic = table_path(data_dir, "image_topic")
    root = new_run_folder(spark, "image_store")
    objects = ImageStore(spark, topic=topic, root=root).catch_up()
    return objects.select("object_name", *size_and_md5("content"))


IMAGE_STORE_SQL = f"""
    SELECT msg_key || '.png' AS object_name, octet_length(payload) AS size_bytes,
        md5(payload) AS md5
    FROM image_topic WHERE {sql.IS_STORABLE}
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key)
"""


def photos_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up, publish and store the photo referenced by each streamed message."""
    topic = table_path(data_dir, "iot_topic")
    photos_path = table_path(data_dir, "photo_files")
    run_dir = new_run_folder(spark, "photos_to_store")
    return PhotosToStore(
        spark, topic=topic, photos=photos_path, output=run_dir
    ).catch_up()


PHOTOS_TO_STORE_SQL = f"""
    SELECT {sql.PHOTO_KEY_EXPR} || '.png' AS object_name, octet_length(content) AS size_bytes,
        md5(content) AS md5, count(*) AS sent
    FROM {sql.STREAMED_MESSAGES_SQL} JOIN photo_files ON file_name = {sql.PHOTO_NAME_EXPR} GROUP BY ALL
"""


def missing_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List photos that are referenced by stored messages but have no matching file."""
    messages = read_table(spark, data_dir, "telemetry_lake")
    return photos.missing_photos(messages, read_table(spark, data_dir, "photo_files"))


MISSING_PHOTOS_SQL = f"""
    SELECT image, count(*) AS messages, count(*) FILTER (violation_code = 4) AS alerts,
        min(msg_offset) AS first_offset
    FROM telemetry_lake ANTI JOIN photo_files ON file_name = {sql.PHOTO_NAME_EXPR}
    WHERE image IS NOT NULL GROUP BY image
"""


def orphan_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List photo files not referenced by any stored or incoming message. Nothing is deleted."""
    stored = read_table(spark, data_dir, "telemetry_lake").select("image")
    incoming = decode_messages_with_field(
        read_table(spark, data_dir, "iot_topic"), "image"
    ).select("image")
    return photos.find_orphan_photos(
        read_table(spark, data_dir, "photo_files"), stored.union(incoming)
    )


ORPHAN_PHOTOS_SQL = rf"""
    SELECT file_name, octet_length(content) AS size_bytes,
        CASE WHEN regexp_full_match(file_name, '(0|-?[1-9][0-9]*)\.jpg')
            THEN 'unreferenced' ELSE 'bad_name' END AS reason
    FROM photo_files
    ANTI JOIN (SELECT image FROM telemetry_lake UNION SELECT image FROM {sql.STREAMED_MESSAGES_SQL})
        ON file_name = {sql.PHOTO_NAME_EXPR}
"""


def duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photo files with identical bytes, a sign of frozen cameras or reused evidence."""
    return photos.find_duplicate_photos(read_table(spark, data_dir, "photo_files"))


DUPLICATE_PHOTOS_SQL = """
    SELECT file_name, md5(content) AS md5, octet_length(content) AS size_bytes,
        count(*) OVER alike AS copies, min(file_name) OVER alike AS first_file
    FROM photo_files WHERE octet_length(content) > 0
    WINDOW alike AS (PARTITION BY content) QUALIFY copies > 1
"""


def reused_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos cited as evidence for multiple tickets, which would not hold up on appeal."""
    return photos.find_reused_evidence(read_table(spark, data_dir, "telemetry_lake"))


REUSED_EVIDENCE_SQL = f"""
    SELECT image, count(*) AS tickets, count(DISTINCT drone_id) AS drones,
        count(DISTINCT violation_code) > 1 AS mixed_codes, min(ticket_id) AS first_ticket
    FROM (SELECT min(msg_offset) AS ticket_id, {sql.MESSAGE_COLUMNS_SQL} FROM telemetry_lake GROUP BY ALL)
    WHERE violation_code IS NOT NULL AND image IS NOT NULL GROUP BY image HAVING tickets > 1
"""


def image_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest storable photo for each key with the drone's original file."""
    image_records = read_table(spark, data_dir, "image_topic")
    return photos.audit_image_topic(
        image_records, read_table(spark, data_dir, "photo_files")
    )


IMAGE_STORE_AUDIT_SQL = f"""
    SELECT msg_key, count(*) AS records, count(DISTINCT payload) AS versions,
        max(msg_offset) AS last_offset,
        CASE WHEN count(content) = 0 THEN 'no_original'
            WHEN arg_max(payload = content, msg_offset) THEN 'intact'
            WHEN bool_or(payload = content) THEN 'overwritten' ELSE 'different' END AS status
    FROM image_topic LEFT JOIN photo_files ON file_name = msg_key || '.jpg'
    WHERE {sql.IS_STORABLE} GROUP BY msg_key
"""


def stream_photo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each streamed message to its photo, matching arrivals within ten minutes."""
    topic = table_path(data_dir, "iot_topic")
    image_topic = table_path(data_dir, "image_topic")
    table = new_run_folder(spark, "photo_match")
    return PhotoMatch(
        spark, topic=topic, image_topic=image_topic, table=table
    ).catch_up()


STREAM_PHOTO_MATCH_SQL = f"""
    SELECT m.msg_offset, drone_id, image, p.msg_offset AS photo_offset,
        octet_length(p.payload) AS size_bytes,
        epoch_us(p.arrived_at) - epoch_us(m.arrived_at) AS delay_us
    FROM {sql.STREAMED_MESSAGES_SQL} m LEFT JOIN image_topic p
        ON p.msg_key = {sql.PHOTO_KEY_EXPR} AND p.payload IS NOT NULL
        AND abs(epoch_us(p.arrived_at) - epoch_us(m.arrived_at)) <= 600000000
    WHERE image IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.msg_offset ORDER BY p.msg_offset) = 1
"""
